from seasonbook.cli import main

main()
